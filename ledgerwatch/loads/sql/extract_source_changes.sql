SELECT staged.*,
       NOT EXISTS (FROM ${all_versions} AS version
                   WHERE version.dimension = staged.feed
                     AND version.entity_id = staged.entity_id) AS is_new
FROM ${source_rows} AS staged
JOIN ${feed_watermarks} USING (feed)
WHERE change_dt > mark
