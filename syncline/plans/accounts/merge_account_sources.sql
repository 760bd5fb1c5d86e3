SELECT origin, username,
       CASE WHEN is_current THEN l.subscription_url ELSE a.subscription_url END AS subscription_url,
       CASE WHEN is_current THEN l.note ELSE a.note END AS note,
       CASE WHEN a.username IS NULL THEN 'inserted'
            WHEN l.username IS NULL AND origin IN (SELECT origin FROM good_listings) THEN 'missing'
            WHEN l.username IS NULL THEN 'unlisted'
            WHEN coalesce(a.subscription_url, '') = coalesce(l.subscription_url, '')
             AND coalesce(a.note, '') = coalesce(l.note, '') THEN 'same'
            ELSE 'updated' END AS change
FROM account_states a FULL JOIN (FROM listed WHERE is_current) l USING (origin, username)
