SELECT dimension AS lookup, code, name, iso_country FROM lookups
