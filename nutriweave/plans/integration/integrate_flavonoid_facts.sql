SELECT * FROM ${numbered_pending_facts}
