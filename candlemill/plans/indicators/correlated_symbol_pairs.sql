SELECT * FROM {{linked_symbols}}
