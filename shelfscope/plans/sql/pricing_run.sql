-- Report rows of a pricing run: the recommendation report with the parsed feed as market snapshot.
WITH market_prices AS ({{_parsed_feed}})
SELECT * FROM ({{recommendation_report}}) r
