WITH {feature_events},
b AS (SELECT brand, count(*) AS n FROM clean WHERE type = 4 AND cate = 8 GROUP BY brand)
SELECT p.sku_id, CAST(coalesce(b.n, 0) AS BIGINT) AS brand_sales FROM products p LEFT JOIN b USING (brand)
