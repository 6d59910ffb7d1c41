-- SHT30 temperature and humidity per sample from bytes 0-1 and 3-4 of a 6-byte frame.
SELECT device, sample_id,
       CASE WHEN octet_length(raw) = 6 THEN round(-45.0 + 175.0 * ('0x' || substring(hex(raw), 1, 4))::INTEGER / 65535.0, 1) END AS temperature,
       CASE WHEN octet_length(raw) = 6 THEN round(100.0 * ('0x' || substring(hex(raw), 7, 4))::INTEGER / 65535.0, 1) END AS humidity
FROM (SELECT device, sample_id, max(raw) AS raw FROM frames WHERE sensor = 'sht30' GROUP BY device, sample_id)
