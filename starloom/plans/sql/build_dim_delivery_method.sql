SELECT * FROM dim_delivery_method
