SELECT origin, username, note, outcome IN ('created', 'updated') AS at_risk
FROM settled WHERE form NOT IN ('empty', 'canonical')
