SELECT doc_id, content, trashed, n_applied, last_seq FROM replayed
