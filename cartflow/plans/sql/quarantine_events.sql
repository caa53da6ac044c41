-- uses: checked_events
SELECT received.*, array_to_string(broken, ',') AS broken_rules FROM checked_events WHERE len(broken) > 0
