SELECT origin, username, doc_id, old_hash, form FROM account_states
