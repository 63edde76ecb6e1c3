WITH full_loads AS (
    SELECT series_id, max(extract_date) AS full_date
    FROM (${named_files})
    WHERE folder = 'FullProcessed' AND table_name = 'Results'
    GROUP BY series_id
)
SELECT series_id, try_cast(regexp_extract(cells['season_year'], '^ *[+-]?[0-9]+ *$') AS INT) AS season_year,
    cells['race_name'] AS race_name, cells['car_number'] AS car_number, cells['team_name'] AS team_name,
    cells['forename'] AS forename, cells['surname'] AS surname, cells['finish_pos'] AS finish_pos,
    try_cast(regexp_extract(cells['start_pos'], '^[ 0-9.eE+-]+$') AS DOUBLE) AS start_pos,
    cells['race_time'] AS race_time, cells['driver_status_update'] AS driver_status_update,
    try_cast(regexp_extract(cells['race_points'], '^[ 0-9.eE+-]+$') AS DOUBLE) AS race_points,
    cells['pos_change'] AS pos_change, extract_date
FROM (${staged_records}) LEFT JOIN full_loads USING (series_id)
WHERE table_name = 'Results' AND season_year IS NOT NULL AND race_name IS NOT NULL AND car_number IS NOT NULL
    AND CASE folder WHEN 'FullProcessed' THEN extract_date = full_date
                    WHEN 'IncrementalProcessed' THEN full_date IS NULL OR extract_date > full_date END
QUALIFY row_number() OVER (
    PARTITION BY series_id, season_year, race_name, car_number
    ORDER BY extract_date DESC, written_at DESC, file_id DESC, line_no DESC
) = 1
