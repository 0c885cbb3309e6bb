SELECT * FROM leasing_now
