SELECT origin, username, subscription_url, url FROM account_states
