WITH serials AS (
  SELECT
    regexp_extract(number, '(?s)^(.*)/([0-9]+)$', 1) AS series,
    regexp_extract(number, '(?s)^(.*)/([0-9]+)$', 2)::BIGINT AS serial,
    count(*) AS uses
  FROM invoice
  WHERE regexp_full_match(number, '(?s).*/[0-9]{1,18}')
  GROUP BY ALL
)
SELECT
  series, serial + 1 AS first_serial,
  lead(serial) OVER (PARTITION BY series ORDER BY serial) - 1 AS last_serial,
  'gap' AS finding, 0 AS invoice_count
FROM serials
QUALIFY last_serial > serial
UNION ALL
SELECT series, serial, serial, 'repeat', uses FROM serials WHERE uses > 1
