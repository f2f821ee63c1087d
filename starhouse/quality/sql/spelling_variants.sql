WITH spellings AS (
    SELECT feed, column_name, raw_value AS variant, count(*) AS variant_rows
    FROM feed_cells
    WHERE @text(raw_value) IS NOT NULL AND feed <> 'marketing_feed'
      AND column_name IN ('membership_type', 'preference', 'store_id', 'item_name', 'status')
    GROUP BY ALL
)
SELECT *, first(variant) OVER w AS usual_spelling, first(variant_rows) OVER w AS usual_rows
FROM spellings
WINDOW w AS (PARTITION BY feed, column_name, nfc_normalize(lower(trim(variant, ' '))) ORDER BY variant_rows DESC, variant)
QUALIFY row_number() OVER w > 1
