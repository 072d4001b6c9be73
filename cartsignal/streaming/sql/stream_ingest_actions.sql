SELECT user_id, sku_id, time, model_id, type, cate, brand, CAST(time AS DATE) AS dt FROM actions WHERE user_id IS NOT NULL AND sku_id IS NOT NULL AND time IS NOT NULL
