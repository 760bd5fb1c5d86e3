SELECT doc_id, 'https://docs.example.com/document/d/' || doc_id || '/export?format=txt' AS doc_link,
       title, content, strlen(content) AS n_bytes
FROM docs WHERE NOT trashed AND sharing = 'link_view'
