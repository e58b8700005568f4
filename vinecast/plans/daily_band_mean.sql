-- Mean temperature per station and UTC day over hours 12 to 16.
SELECT id_estacion, validTimeUtc::DATE AS date, avg(temperature) AS temperature_avg_from_12_to_16
FROM hourly_weather WHERE hour(validTimeUtc) BETWEEN 12 AND 16
GROUP BY id_estacion, validTimeUtc::DATE
