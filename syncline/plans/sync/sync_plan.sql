SELECT origin, username, url, decision, doc_id, old_hash, new_hash FROM planned
