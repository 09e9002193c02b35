SELECT * FROM corpus WHERE regexp_matches(text, '[^\s\x0b\x85\pZ]')
