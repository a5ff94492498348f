SELECT id, login_name, nick_name, name, phone_num, email, head_img, user_level, birthday, gender, create_time,
       operate_time, status
FROM user_info
