SELECT series_id,
    try_cast(regexp_extract(cells['season_year'], '^ *[+-]?[0-9]+ *$') AS INT) AS season_year,
    try_cast(regexp_extract(cells['race_round'], '^ *[+-]?[0-9]+ *$') AS INT) AS race_round,
    cells['car_no'] AS car_no, cells['race_name'] AS race_name, cells['driver_id'] AS driver_id,
    cells['team_name'] AS team_name,
    try_cast(regexp_extract(cells['quali_pos'], '^ *[+-]?[0-9]+ *$') AS INT) AS quali_pos,
    cells['best_q1'] AS best_q1, cells['best_q2'] AS best_q2, cells['best_q3'] AS best_q3, extract_date
FROM (${staged_records})
WHERE table_name = 'Qualifying' AND season_year IS NOT NULL AND race_round IS NOT NULL AND car_no IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY series_id, season_year, race_round, car_no
    ORDER BY extract_date DESC, written_at DESC, file_id DESC, line_no DESC
) = 1
