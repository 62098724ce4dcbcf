SELECT * FROM $typed_sink ANTI JOIN recent_listings USING (listing_id) WHERE listing_id IS NOT NULL
