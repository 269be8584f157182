SELECT * FROM dim_order_channel
