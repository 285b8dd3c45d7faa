WITH sales AS {{staged_winners}}
SELECT * FROM {{store_day_totals}}
