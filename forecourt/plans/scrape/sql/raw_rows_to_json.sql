SELECT
    model, title, year, color, mileage, price, seller, location, state, url, image,
    listing_id, installment, variant, transmission
FROM lake_listings
