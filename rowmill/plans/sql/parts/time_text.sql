left(strftime($1, '%Y/%m/%d %H:%M:%S.%f'), 21)
