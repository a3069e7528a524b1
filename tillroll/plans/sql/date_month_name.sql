-- Month name per typed line.
SELECT "index", MonthName FROM calendar_features
