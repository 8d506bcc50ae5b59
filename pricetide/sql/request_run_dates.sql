SELECT request_id, CAST(timezone('Europe/Moscow', received_at) AS DATE) AS run_date FROM refresh_requests
