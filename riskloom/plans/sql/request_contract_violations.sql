-- uses: bodies
SELECT request_no, fault[1] AS violation, unnest(fault[2]) AS field
FROM (
    SELECT request_no, unnest(if(members IS NULL, [('malformed', [''])], [
        ('extra', [key FOR key IN map_keys(members) IF NOT list_contains(names[:13], key)]),
        ('missing', missing),
        ('too_long', [names[i] FOR i IN [1, 2] IF length(sent[i]) > 128]),
        ('unreadable', [name FOR name IN unreadable IF name <> 'is_fraud']),
        ('out_of_range', [name FOR name IN out_of_range IF name <> 'is_fraud'])])) AS fault
    FROM bodies
)
