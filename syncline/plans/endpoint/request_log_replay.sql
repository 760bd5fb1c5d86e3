SELECT doc_id, title, content, sharing, trashed FROM replayed
