from corate.cli import main

main()
