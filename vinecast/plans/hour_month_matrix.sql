-- Total UV index by calendar month and UTC hour.
SELECT month(validTimeUtc) AS month,
  sum(uvIndex) FILTER (WHERE hour(validTimeUtc) = 0) AS hour_0,
  sum(uvIndex) FILTER (WHERE hour(validTimeUtc) = 1) AS hour_1,
  sum(uvIndex) FILTER (WHERE hour(validTimeUtc) = 2) AS hour_2,
  sum(uvIndex) FILTER (WHERE hour(validTimeUtc) = 3) AS hour_3,
  sum(uvIndex) FILTER (WHERE hour(validTimeUtc) = 4) AS hour_4,
  sum(uvIndex) FILTER (WHERE hour(validTimeUtc) = 5) AS hour_5,
  sum(uvIndex) FILTER (WHERE hour(validTimeUtc) = 6) AS hour_6,
  sum(uvIndex) FILTER (WHERE hour(validTimeUtc) = 7) AS hour_7,
  sum(uvIndex) FILTER (WHERE hour(validTimeUtc) = 8) AS hour_8,
  sum(uvIndex) FILTER (WHERE hour(validTimeUtc) = 9) AS hour_9,
  sum(uvIndex) FILTER (WHERE hour(validTimeUtc) = 10) AS hour_10,
  sum(uvIndex) FILTER (WHERE hour(validTimeUtc) = 11) AS hour_11,
  sum(uvIndex) FILTER (WHERE hour(validTimeUtc) = 12) AS hour_12,
  sum(uvIndex) FILTER (WHERE hour(validTimeUtc) = 13) AS hour_13,
  sum(uvIndex) FILTER (WHERE hour(validTimeUtc) = 14) AS hour_14,
  sum(uvIndex) FILTER (WHERE hour(validTimeUtc) = 15) AS hour_15,
  sum(uvIndex) FILTER (WHERE hour(validTimeUtc) = 16) AS hour_16,
  sum(uvIndex) FILTER (WHERE hour(validTimeUtc) = 17) AS hour_17,
  sum(uvIndex) FILTER (WHERE hour(validTimeUtc) = 18) AS hour_18,
  sum(uvIndex) FILTER (WHERE hour(validTimeUtc) = 19) AS hour_19,
  sum(uvIndex) FILTER (WHERE hour(validTimeUtc) = 20) AS hour_20,
  sum(uvIndex) FILTER (WHERE hour(validTimeUtc) = 21) AS hour_21,
  sum(uvIndex) FILTER (WHERE hour(validTimeUtc) = 22) AS hour_22,
  sum(uvIndex) FILTER (WHERE hour(validTimeUtc) = 23) AS hour_23
FROM hourly_weather GROUP BY month(validTimeUtc)
