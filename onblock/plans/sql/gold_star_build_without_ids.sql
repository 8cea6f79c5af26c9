SELECT * FROM named_facts
