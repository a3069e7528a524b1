-- Weekday name per typed line.
SELECT "index", NameOfDay FROM calendar_features
