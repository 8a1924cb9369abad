-- Newest node-leave row of every token since the cutoff; ties go to the greatest id.
SELECT id_, class_, token_, node_, enter_, leave_, duration_, date_
FROM (
    SELECT *, row_number() OVER (PARTITION BY token_ ORDER BY leave_ DESC, id_ DESC) AS rn
    FROM wf_log WHERE leave_ IS NOT NULL AND leave_ >= TIMESTAMP '${cutoff}'
) WHERE rn = 1
