WITH outcomes AS (
    SELECT row_id, event_type, scored_by FROM log_rows
    WHERE event_type IN ('PhysioCalled', 'PointLet', 'PointFault', 'PointScored')
), seen AS (
    SELECT list_sort(list_distinct(list(event_type))) AS types,
        list_sort(list_distinct(list(scored_by))) AS scorers
    FROM outcomes
)
SELECT row_id, list_transform(types, lambda t: if(t = event_type, 1, 0)) AS type_flags,
    list_transform(scorers, lambda s: if(s = scored_by, 1, 0)) AS scored_by_flags
FROM outcomes, seen
