SELECT
    sku,
    count(*) AS transactions,
    regr_slope(ln(quantity), ln(price)) AS elasticity,
    regr_intercept(ln(quantity), ln(price)) AS intercept
FROM fact_sales
WHERE sku != '' AND price > 0 AND quantity > 0
GROUP BY sku
HAVING count(*) >= 30 AND count(DISTINCT price) > 1
