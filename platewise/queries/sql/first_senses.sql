FROM lex_senses
QUALIFY row_number() OVER (PARTITION BY lemma ORDER BY strpos('nvar', pos), sense_rank) = 1
