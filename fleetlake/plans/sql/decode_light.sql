-- BH1750 lux per sample: unsigned big-endian 16 bits / 1.2, one decimal; other lengths give null.
SELECT device, sample_id,
       CASE WHEN octet_length(raw) = 2 THEN round(('0x' || hex(raw))::INTEGER / 1.2, 1) END AS lux
FROM (SELECT device, sample_id, max(raw) AS raw FROM frames WHERE sensor = 'bh1750' GROUP BY device, sample_id)
