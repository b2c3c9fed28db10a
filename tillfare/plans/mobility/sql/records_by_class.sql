-- uses: trips_by_class
SELECT license_class, record_count FROM trips_by_class ORDER BY record_count DESC
