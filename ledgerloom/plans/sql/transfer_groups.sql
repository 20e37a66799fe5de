WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([from_account_id, to_account_id]) AS member,
        unnest([to_account_id, from_account_id]) AS onward
    FROM match_transfers
), reached(account_id, member) AS (
    SELECT member, member FROM links
    UNION
    SELECT account_id, onward FROM reached JOIN links USING (member)
), members AS (
    SELECT account_id, min(member) AS group_id FROM reached GROUP BY account_id
)
SELECT account_id, group_id, count(*) OVER circle AS group_size,
    (sum(sum(amount)) OVER circle)::DECIMAL(28, 2) AS group_volume
FROM members LEFT JOIN match_transfers ON from_account_id = account_id
GROUP BY account_id, group_id
WINDOW circle AS (PARTITION BY group_id)
