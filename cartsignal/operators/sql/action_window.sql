WITH {feature_events}
SELECT user_id, sku_id, time, model_id, type, cate, brand FROM ev
