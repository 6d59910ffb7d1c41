-- ADS1115 single-ended voltages: signed big-endian 16 bits x 0.000125 V, four decimals, negatives to 0.
WITH s AS (
  SELECT device, sample_id,
         max(CASE WHEN sensor = 'adc0' THEN raw END) AS r0,
         max(CASE WHEN sensor = 'adc1' THEN raw END) AS r1
  FROM frames WHERE sensor IN ('adc0', 'adc1') GROUP BY device, sample_id
), v AS (
  SELECT device, sample_id,
         CASE WHEN octet_length(r0) = 2 THEN round(CAST(CASE WHEN ('0x' || hex(r0))::INTEGER >= 32768 THEN ('0x' || hex(r0))::INTEGER - 65536 ELSE ('0x' || hex(r0))::INTEGER END AS DECIMAL(10,0)) * 0.000125, 4)::DOUBLE END AS a0,
         CASE WHEN octet_length(r1) = 2 THEN round(CAST(CASE WHEN ('0x' || hex(r1))::INTEGER >= 32768 THEN ('0x' || hex(r1))::INTEGER - 65536 ELSE ('0x' || hex(r1))::INTEGER END AS DECIMAL(10,0)) * 0.000125, 4)::DOUBLE END AS a1
  FROM s
)
SELECT device, sample_id,
       CASE WHEN a0 < 0 THEN 0.0 ELSE a0 END AS adc0_voltage,
       CASE WHEN a1 < 0 THEN 0.0 ELSE a1 END AS adc1_voltage
FROM v
