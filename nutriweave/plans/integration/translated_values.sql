SELECT * FROM ${pending_facts}
