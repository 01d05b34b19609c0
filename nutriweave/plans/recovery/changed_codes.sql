SELECT food_code, status FROM ${edition_code_diff} WHERE status <> 'shared'
