SELECT sku_id, count(DISTINCT cate) AS n_cate, count(DISTINCT brand) AS n_brand
FROM actions WHERE sku_id IS NOT NULL GROUP BY sku_id
HAVING count(DISTINCT cate) >= 2 OR count(DISTINCT brand) >= 2
