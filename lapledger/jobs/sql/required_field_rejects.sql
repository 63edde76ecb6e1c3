SELECT doc_id, race_no, entry_in_race AS entry_no, driver_number, array_to_string(list_where(
    ['raceName', 'date', 'time', 'circuitName', 'country', 'locality', 'position', 'permanentNumber', 'code',
     'givenName', 'familyName', 'Driver.nationality', 'dateOfBirth', 'Constructor.name', 'Constructor.nationality'],
    list_transform(
        [race_name, date_text, race_time, track_name, country, city, position_text, permanent_text, driver_code,
         forename, surname, driver_nationality, birth_text, team_name, team_nationality],
        lambda field: field IS NULL
    )
), ',') AS missing_fields
FROM (${document_entries})
WHERE endpoint = 'qualifying' AND missing_fields <> ''
