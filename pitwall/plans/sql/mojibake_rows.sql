SELECT lower(trim(circuit_id)) AS circuit_ref, name FROM circuits WHERE contains(name, chr(65533))
