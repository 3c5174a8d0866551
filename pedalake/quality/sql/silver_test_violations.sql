-- needs: failed_trip_tests
SELECT test_name, column_name, ride_id, source_file FROM failed_trip_tests WHERE fails AND in_silver
