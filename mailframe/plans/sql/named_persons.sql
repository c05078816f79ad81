SELECT count(nullif(display_name, '')) AS named_persons FROM persons
