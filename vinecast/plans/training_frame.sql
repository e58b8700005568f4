-- Labelled modelling rows: enriched rows of seasons 14 to 21.
SELECT * FROM ({{enrich_with_weather}}) WHERE campana BETWEEN 14 AND 21
