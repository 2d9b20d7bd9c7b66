-- The last text in the list $3 that is paired with the name $1 in the list $2.
[($3)[i] FOR i IN range(1, least(len($2), len($3)) + 1) IF ($2)[i] = $1][-1]
