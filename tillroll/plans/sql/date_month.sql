-- Month number per typed line.
SELECT "index", Month FROM calendar_features
