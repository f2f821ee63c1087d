WITH trimmed AS (
    SELECT file_name, feed_pos, regexp_replace(line_text, '^\x{FEFF}|\r$', '', 'g') AS line FROM member_csv_lines
),
lines AS (
    SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY feed_pos) - 1 AS record_no,
           regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*))*') AS well_formed,
           [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]*)', 1)] AS fields
    FROM trimmed WHERE line <> ''
),
records AS (
    SELECT file_name, line.record_no, head.fields AS names, line.fields,
           NOT (line.well_formed AND head.well_formed) OR len(line.fields) > len(head.fields) AS malformed
    FROM lines AS line JOIN lines AS head USING (file_name)
    WHERE head.record_no = 0 AND line.record_no > 0
),
bound AS (
    SELECT file_name, record_no, malformed, if(malformed, NULL, fields) AS kept,
           kept[list_position(names, 'Id')] AS id,
           kept[list_position(names, 'Name')] AS full_name,
           kept[list_position(names, 'MembershipType')] AS tier,
           kept[list_position(names, 'JoinDate')] AS joined,
           kept[list_position(names, 'ExpirationDate')] AS expires
    FROM records
)
SELECT file_name, record_no, malformed, @text(id) AS member_id, @text(full_name) AS member_name,
       @text(tier) AS membership_type, @text(joined) AS join_date, @text(expires) AS expiration_date
FROM bound
