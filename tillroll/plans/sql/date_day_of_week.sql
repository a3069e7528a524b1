-- Weekday number (Sunday 1) per typed line.
SELECT "index", DayOfWeek FROM calendar_features
