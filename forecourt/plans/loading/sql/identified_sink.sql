SELECT *, extracted_date::DATE AS day FROM daily_sink WHERE listing_id NOT IN ('None', 'nan')
