SELECT origin, username,
       regexp_replace(a.note, 'https?://[A-Za-z0-9.:-]+/document/d/', 'https://mirror.example.org/document/d/', 'g')
         AS note,
       coalesce(len([link FOR link IN regexp_extract_all(a.note, 'https?://[A-Za-z0-9.:-]+/document/d/')
                     IF link <> 'https://mirror.example.org/document/d/']), 0)::INT AS n_moved
FROM account_states a
