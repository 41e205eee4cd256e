-- Holds for a log that began after 1970 and ended more than the idle time ago.
-- uses: traffic_window
select * from traffic_window
