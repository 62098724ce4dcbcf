CASE WHEN lower($1) = 'myvi' THEN 'Myvi' ELSE $1 END
