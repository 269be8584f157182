SELECT * FROM dim_payment_method
