"""Jobs that decode, validate, compact and expire the records of stored topics."""
