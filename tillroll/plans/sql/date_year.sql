-- Calendar year per typed line.
SELECT "index", Year FROM calendar_features
