-- uses: attribution_gaps
FROM attribution_gaps
