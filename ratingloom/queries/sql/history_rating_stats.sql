-- uses: stream_history_stats
SELECT entity, entity_id, ratings_count, mean_rating FROM stream_history_stats
