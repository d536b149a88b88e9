WITH payments AS (
  SELECT
    p.*,
    (
      partner_id, payment_type, currency, amount,
      (SELECT list_sort(list(DISTINCT invoice_id)) FROM invoice_payment WHERE payment_id = p.id)
    ) AS likeness
  FROM payment p
  WHERE state = 'posted' AND partner_id IS NOT NULL
),
gaps AS (
  SELECT
    *,
    payment_date
      - lag(payment_date) OVER (PARTITION BY likeness ORDER BY payment_date, create_ts, id) AS gap
  FROM payments
),
bursts AS (
  SELECT
    *,
    count(*) FILTER (gap > 3) OVER (PARTITION BY likeness ORDER BY payment_date, create_ts, id)
      AS burst
  FROM gaps
)
SELECT
  id AS payment_id,
  first(id) OVER one_burst AS original_id,
  (payment_date - first(payment_date) OVER one_burst)::INT AS days_after,
  amount,
  currency
FROM bursts
WINDOW one_burst AS (PARTITION BY likeness, burst ORDER BY payment_date, create_ts, id)
QUALIFY id <> original_id
