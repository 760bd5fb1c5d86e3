SELECT DISTINCT *, CASE WHEN coalesce(subscription_url, '') = '' THEN 'skip_no_url' END AS skip_reason FROM accounts
