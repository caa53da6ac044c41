-- uses: segment_abandonment
SELECT * FROM segment_abandonment
